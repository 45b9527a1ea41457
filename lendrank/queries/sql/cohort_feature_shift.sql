-- uses: affordability_features
SELECT feature, salaried_min, salaried_max,
    avg(value) FILTER (is_salaried) AS salaried_mean,
    avg(value) FILTER (NOT is_salaried) AS other_mean,
    avg((value < salaried_min OR value > salaried_max)::INT) FILTER (NOT is_salaried) AS outside_share
FROM (
    SELECT feature, value, (occupation_type = 'salaried') IS TRUE AS is_salaried,
        min(value) FILTER (is_salaried) OVER (PARTITION BY feature) AS salaried_min,
        max(value) FILTER (is_salaried) OVER (PARTITION BY feature) AS salaried_max
    FROM (UNPIVOT affordability_features ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE value)
    JOIN customer_master USING (customer_id))
GROUP BY ALL
