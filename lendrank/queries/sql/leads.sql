-- uses: ranking_of__candidates
SELECT *, (1 - rank / n) * 100 AS percentile FROM ranking_of__candidates
