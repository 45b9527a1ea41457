WITH found AS (
    SELECT request_id, lower(coalesce(request_text, '')) AS t,
        coalesce(nullif(regexp_extract(t, 'top[\s\pZ]*(\d+)', 1), ''), regexp_extract(t, 'first[\s\pZ]*(\d+)', 1))
            AS digits,
        [regexp_extract(t,
            'income[\s\pZ]*(?:above|over|more than|greater than)[\s\pZ]*([\d,.]+)[\s\pZ]*(lakh|crore|k|thousand)?',
            ['number', 'unit']),
         regexp_extract(t, 'income[\s\pZ]*(?:below|under|less than)[\s\pZ]*([\d,.]+)[\s\pZ]*(lakh|crore|k|thousand)?',
            ['number', 'unit'])] AS bounds
    FROM lead_requests
)
SELECT request_id, least(coalesce(nullif(try_cast(digits AS DOUBLE), 0), 10), 2147483647)::INT AS lead_limit,
    rupees[1] AS min_income, rupees[2] AS max_income,
    CASE WHEN regexp_matches(t, '(haven''t|not|no) applied') THEN 0 WHEN contains(t, 'applied') THEN 1 END AS applied,
    CASE WHEN contains(t, 'not converted') THEN 0 WHEN contains(t, 'converted') THEN 1 END AS converted
FROM (
    SELECT *, [try_cast(regexp_extract(replace(b.number, ',', ''), '^\d*\.?\d*') AS DOUBLE)
        * CASE b.unit WHEN 'lakh' THEN 100000 WHEN 'crore' THEN 10000000 WHEN 'k' THEN 1000 WHEN 'thousand' THEN 1000
            ELSE 1 END FOR b IN bounds] AS rupees
    FROM found)
