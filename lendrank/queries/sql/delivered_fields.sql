-- Every delivered data line with its list of fields, which is null if the quoting is broken.
SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
    nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS f
FROM inbound_lines WHERE line_no <> 1
