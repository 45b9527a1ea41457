-- uses: saved_codes_of__with_defaults__behavior_of__log_snapshots
SELECT * FROM saved_codes_of__with_defaults__behavior_of__log_snapshots WHERE scope >= '2025-05-31'
