-- uses: classified_ledger
SELECT true_category,
    row_number() OVER (PARTITION BY true_category ORDER BY n_rows DESC, template, predicted_category)::INT AS list_no,
    template, predicted_category, n_rows
FROM (
    SELECT true_category, predicted_category, count(*) AS n_rows,
        trim(regexp_replace(regexp_replace(
            translate(coalesce(narration_raw, ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS template
    FROM classified_ledger WHERE true_category <> predicted_category GROUP BY ALL)
QUALIFY list_no <= 20
