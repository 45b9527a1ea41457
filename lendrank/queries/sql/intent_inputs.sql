-- uses: values_of__saved_codes_of__latest__with_defaults__behavior_of__whole_log
SELECT * FROM values_of__saved_codes_of__latest__with_defaults__behavior_of__whole_log
