import pytest

from lendrank import schemas
from lendrank.operators.encoding import (
    collect_category_lists,
    encode,
    encode_by_join,
    fit_category_codes,
)
from lendrank.sources.tables import Folder
from tests.support import table_of

COLUMNS = ["city_tier", "residence_type"]


def make_customers_with_tiers(spark, tiers):
    records = (
        {"customer_id": str(i), "city_tier": tier} for i, tier in enumerate(tiers)
    )
    return table_of(spark, schemas.CUSTOMERS, records)


@pytest.mark.usefixtures("either_plan")
def test_list_and_join_encoding_match_for_saved_codes(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write(
        schemas.CATEGORY_CODES,
        fit_category_codes(
            make_customers_with_tiers(spark, ["metro", "Metro", "", None, "nan", "é"]),
            COLUMNS,
        ),
    )
    codes_df = folder.read(schemas.CATEGORY_CODES)
    assert (
        codes_df.filter("column_name = 'city_tier' AND category = 'nan'")
        .first()
        .n_customers
        == 2
    )

    expected = {"": 0, "Metro": 1, "metro": 2, None: 3, "nan": 3, "é": 4, "metro ": -1}
    customers_df = make_customers_with_tiers(spark, expected)
    for encoded_df in (
        encode(customers_df, collect_category_lists(codes_df, COLUMNS, 100)),
        encode_by_join(customers_df, codes_df, COLUMNS),
    ):
        assert (
            dict(encoded_df.select("city_tier", "city_tier_enc").collect()) == expected
        )
        assert encoded_df.columns == [
            *customers_df.columns,
            "city_tier_enc",
            "residence_type_enc",
        ]
