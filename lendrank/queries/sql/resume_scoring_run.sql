-- uses: rank_leads
SELECT * FROM rank_leads
