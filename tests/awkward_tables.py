"""Build a copy of the test tables with nulls, duplicates, customer key skew and hand-written edge cases added.

All added rows and corrupted values are synthetic.
"""

from pathlib import Path

import duckdb

# Non-nullable columns, by table.
_NON_NULL_COLUMNS = {
    "customer_master": ["customer_id"],
    "transaction_ledger": ["transaction_id"],
    "behavioral_log": ["event_id"],
    "loan_outcomes": ["customer_id"],
    "inbound_lines": ["line_id", "feed", "file_name", "line_no", "received_at"],
    "lead_requests": ["request_id"],
    "saved_views": ["view_id"],
}

_EDGE_CASES_SQL = """
UPDATE transaction_ledger SET customer_id = 'CUST00000003' WHERE md5(transaction_id) < '5';
UPDATE behavioral_log SET customer_id = 'CUST00000004' WHERE md5(event_id) < '5';

INSERT INTO customer_master (customer_id, occupation_type, city_tier, declared_annual_income, relationship_tenure_years)
VALUES ('twin-a', 'nan', '', 'NaN', 'NaN'), ('twin-b', 'nan', '', 'NaN', 'NaN'),
    ('all', 'all', 'unknown', 'Infinity', 1),
    ('NEGATIVE', E' say "hi",\\nbye\\\\ ', 'metro', -12, '-Infinity'),
    ('EVEN', E'\\t' || chr(160), 'métro', 0, 'Infinity'),
    ('DRESSED', 'salaried', NULL, 600000, 2), ('', 'salaried', NULL, 'NaN', 2);

INSERT INTO transaction_ledger VALUES
    ('X1', 'NEGATIVE', '2025-01-31', -500.00, 'credit', NULL, 'sal', 'salary'),
    ('X2', 'NEGATIVE', '2025-02-01', -100.00, 'debit', NULL, 'loan५', 'EMI'),
    ('X3', 'EVEN', '2025-03-01', 0.10, 'credit', NULL, 'éemi rent_', 'all'),
    ('X4', 'EVEN', '2025-04-01', -0.10, 'credit', NULL, E'a,"b"\\r\\n\\\\', ''),
    ('X5', 'EVEN', '2025-04-02', -7.00, 'debit', '', ' bounce ', NULL),
    ('X6', 'DRESSED', '2025-05-31', 100.00, 'credit', NULL, 'transfer-in', NULL),
    ('X7', 'DRESSED', '2025-06-27', 150.00, 'credit', NULL, 'transfer-intl', NULL),
    ('X8', '', '1999-12-31', NULL, 'credit', NULL, '', NULL);

INSERT INTO behavioral_log VALUES
    ('Y1', 'EVEN', '2025-05-30 00:00:00', 'product_page_view', 'none', NULL),
    ('Y2', 'EVEN', '2025-05-30 00:00:00.000001', 'product_page_view', 'Zed', NULL),
    ('Y3', 'NEGATIVE', '2025-06-30 00:00:00', 'loan_calculator_used', '', -1),
    ('Y4', 'DRESSED', '2025-06-30 00:00:00.000001', 'loan_calculator_used', NULL, 2147483647),
    ('Y5', 'DRESSED', NULL, 'loan_calculator_used', NULL, 2147483647),
    ('Y6', 'all', '2025-03-09 02:30:00', 'product_page_view', 'all', 1);

INSERT INTO loan_outcomes VALUES ('twin-a', 2, -1, NULL, 'NaN'), ('EVEN', 1, 1, NULL, 'Infinity');

INSERT INTO inbound_lines
SELECT 1000000 + row_number() OVER (), feed, 'late.csv', line_no, '2025-08-01', raw_line
FROM (VALUES
    ('ledger', 1, ''), ('ledger', 1, ' Amount,amount,,É.X'), ('unknown', 1, 'a'), ('unknown', 2, 'a'),
    ('ledger', 2, 'X1,EVEN,2024-02-29,1.5,credit,""," ""SAL"" ",'), ('ledger', 3, 'X1,DRESSED,,,,,,'),
    ('ledger', 4, 'N1,nobody,2025-02-29,1,,,,'), ('ledger', 5, 'N2,nobody,2025-02-28,1e3,,,,'),
    ('ledger', 6, 'N3,nobody,,,,,a"b,'), ('ledger', 7, '#N4, nobody ,,-0,,,\\,'),
    ('behavior', 0, 'E,C,2025-03-09 02:30:00,,,-007'), ('behavior', 3, 'E,C,2025-03-09 24:00:00,,,'),
    ('customers', 2, 'NEW,,,,,1.,,,,,'), ('customers', 3, 'NEW,,,,,1.25,,,,,'), ('customers', 4, 'EVEN,,,,,,,,,,'),
    ('outcomes', 2, 'A,0,1,,'), ('outcomes', 3, 'A,,1,,'), ('outcomes', 4, 'A,01,1,,'), ('outcomes', 5, '"",1,1,,')
) lines(feed, line_no, raw_line);

INSERT INTO lead_requests
SELECT 1000000 + row_number() OVER (), text, (SELECT embedding FROM tag_prototypes WHERE prototype_id = near)
FROM (VALUES
    ('top 99999999999999999999', NULL), ('first 3 top 0', 4), (NULL, 12), ('income under 60k', NULL),
    ('income above 2 lakh income below 1 lakh', NULL), ('income over .5lakh top 40', NULL),
    ('income over 1.2.5 k income less than 1,00,000 not applied', NULL), ('income over ,. converted', NULL),
    ('income under 60k', NULL), ('income below 0', NULL)
) asked(text, near);

INSERT INTO saved_views VALUES (1001, '', NULL, NULL), (1002, NULL, 'nan', 'twin'), (1003, NULL, NULL, E'\\teve ');
INSERT INTO draft_rules VALUES (1000, '', 'dr', 'other');
UPDATE model_features SET categories = NULL WHERE feature = 'city_tier_enc';
UPDATE model_features SET categories = ['owned', NULL, 'nan', 'owned'] WHERE feature = 'residence_type_enc';

INSERT INTO transaction_ledger
SELECT * FROM transaction_ledger WHERE md5(transaction_id) LIKE '%0' OR transaction_id = 'X7';
INSERT INTO behavioral_log SELECT * FROM behavioral_log WHERE md5(event_id) LIKE '%0';
"""


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Add edge cases to the tables in `source_dir` and write them to `target_dir`, one Parquet file per table."""
    conn = duckdb.connect()
    tables = [
        *_NON_NULL_COLUMNS,
        "tag_prototypes",
        "model_trees",
        "model_features",
        "draft_rules",
    ]
    for table in tables:
        conn.read_parquet(f"{source_dir}/{table}.parquet").create(table)
    for table, non_null_columns in _NON_NULL_COLUMNS.items():
        for column in set(conn.table(table).columns) - set(non_null_columns):
            conn.execute(
                f"UPDATE {table} SET {column} = NULL WHERE md5({non_null_columns[0]} || '{column}') < '1'"
            )
    conn.execute(_EDGE_CASES_SQL)
    for table in tables:
        conn.table(table).write_parquet(str(target_dir / f"{table}.parquet"))
