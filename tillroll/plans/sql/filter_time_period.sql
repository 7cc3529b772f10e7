SELECT * FROM date_times WHERE time_period IN ('Late_Hours', 'Morning', 'Midday', 'Evening')
