-- uses: ranking_of__scenario_candidates
SELECT scope AS scenario, count(*) FILTER (rank <> current_rank) AS moved_leads,
    avg(abs(rank - current_rank)) AS mean_rank_shift,
    count(*) FILTER (rank <= n // 5 AND current_rank > n // 5) AS new_in_top,
    avg(converted_flag) FILTER (rank <= n // 5) AS top_conversion
FROM ranking_of__scenario_candidates GROUP BY scope
