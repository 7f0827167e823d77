SELECT * FROM {clean_trips} WHERE year = '2026' AND month = '02'
