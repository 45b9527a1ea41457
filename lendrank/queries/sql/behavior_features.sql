-- uses: behavior_of__whole_log
SELECT * EXCLUDE (scope) FROM behavior_of__whole_log
