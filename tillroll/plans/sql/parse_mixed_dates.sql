SELECT "index",
       CASE WHEN regexp_matches(date_of_birth, '^\S(.*\S)?$') THEN CAST(try_strptime(date_of_birth, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y', '%B %d, %Y', '%Y %b %d', '%b %Y %d', '%d %b %Y', '%b %d, %Y', '%m/%d/%Y', '%d/%m/%Y', '%Y%m%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS DATE) END AS date_of_birth,
       CASE WHEN regexp_matches(join_date, '^\S(.*\S)?$') THEN CAST(try_strptime(join_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y', '%B %d, %Y', '%Y %b %d', '%b %Y %d', '%d %b %Y', '%b %d, %Y', '%m/%d/%Y', '%d/%m/%Y', '%Y%m%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS DATE) END AS join_date
FROM legacy_users
