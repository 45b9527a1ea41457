-- uses: month_ends
SELECT * FROM behavioral_log JOIN month_ends ON event_time <= scope::TIMESTAMP
