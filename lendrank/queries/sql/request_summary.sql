-- uses: request_matches
SELECT request_id, coalesce(n, 0) AS match_count, least(match_count, lead_limit) AS shown_count,
    concat_ws('|', if(product IS NULL, NULL, 'product'), if(occupation IS NULL, NULL, 'occupation'),
        if(min_income IS NULL, NULL, 'min_income'), if(max_income IS NULL, NULL, 'max_income'),
        if(converted IS NULL, NULL, 'converted'), if(applied IS NULL, NULL, 'applied')) AS filters_applied
FROM request_filters LEFT JOIN (SELECT request_id, count(*) AS n FROM request_matches GROUP BY ALL) USING (request_id)
