"""Checksum and format validators that filter out false-positive identifier matches."""

import ipaddress
import re

_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
# Verhoeff's base permutation, applied one additional time at each digit position.
_VERHOEFF_PERMUTATION = (1, 5, 7, 6, 2, 8, 3, 0, 9, 4)


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of `text`."""
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Validate a Luhn checksum (payment cards): with every second digit from the right doubled, the digit sum ends in 0."""
    reversed_digits = [int(digit) for digit in reversed(digits)]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Validate an IBAN checksum: with the first four characters moved to the end and letters as 10-35, mod 97 is 1."""
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
        == 1
    )


def passes_verhoeff(digits: str) -> bool:
    """Validate a Verhoeff checksum (Aadhaar): the permuted digits compose to the identity in the dihedral group D5."""
    is_reflected, rotation = False, 0
    for position, digit in enumerate(map(int, reversed(digits))):
        for _ in range(position % 8):
            digit = _VERHOEFF_PERMUTATION[digit]
        rotation += -digit if is_reflected else digit
        is_reflected ^= digit >= 5
    return not is_reflected and rotation % 5 == 0


def is_card_number(text: str) -> bool:
    """Check for 13 to 19 digits with a valid Luhn checksum."""
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone_number(text: str) -> bool:
    """Check for 9 to 15 digits."""
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4_address(text: str) -> bool:
    """Check that every octet is at most 255, allowing any number of leading zeros."""
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def is_ipv6_address(text: str) -> bool:
    """Check for a valid IPv6 address with at least three explicit groups, to exclude scoped names in source code."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def is_iban(text: str) -> bool:
    """Check for 15 to 34 alphanumeric characters with a valid mod-97 checksum."""
    account = text.replace(" ", "")
    return 15 <= len(account) <= 34 and passes_mod97(account)


def is_aadhaar_number(text: str) -> bool:
    """Check that the digits have a valid Verhoeff checksum."""
    return passes_verhoeff(extract_digits(text))


def is_social_security_number(text: str) -> bool:
    """Check that no part is zero and that the area number is in the issued range."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
