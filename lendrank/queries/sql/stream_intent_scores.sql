-- uses: intent_scores
SELECT * FROM intent_scores
