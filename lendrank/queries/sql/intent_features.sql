-- uses: latest__with_defaults__behavior_of__whole_log
SELECT * EXCLUDE (scope) FROM latest__with_defaults__behavior_of__whole_log
