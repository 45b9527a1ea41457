-- uses: ranking_of__past_candidates
SELECT customer_id, arg_min(rank, scope) AS previous_rank, arg_max(rank, scope) AS current_rank,
    previous_rank - current_rank AS rank_gain,
    if(current_rank <= n // 5, if(previous_rank <= n // 5, 'stayed', 'entered'),
        if(previous_rank <= n // 5, 'left', 'outside')) AS movement
FROM ranking_of__past_candidates GROUP BY customer_id, n
