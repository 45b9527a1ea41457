SELECT last_day(make_date(2025, month, 1)) AS scope FROM generate_series(1, 6) months(month)
