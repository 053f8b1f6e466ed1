SELECT r.user_id, r.date, r.login_hour_deviation AS hour_dev_rows, c.login_hour_deviation AS hour_dev_calendar,
       r.usb_freq_7day AS usb_rows, c.usb_freq_7day AS usb_calendar,
       r.distinct_locations_7day AS locations_rows, c.distinct_locations_7day AS locations_calendar
FROM {feature_table} r JOIN {feature_table_calendar} c USING (user_id, date)
WHERE abs(r.login_hour_deviation - c.login_hour_deviation) > 1e-9 OR r.usb_freq_7day <> c.usb_freq_7day
   OR r.distinct_locations_7day <> c.distinct_locations_7day
