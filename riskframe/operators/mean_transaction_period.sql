-- Mean of consecutive gaps, floored to hours: (latest - earliest) / (n - 1).
SELECT user_id,
       CASE WHEN count(*) > 1 THEN date_diff('microsecond', min(created_date), max(created_date))
                                   // ((count(*) - 1) * 3600000000) END AS mean_transaction_period
FROM transactions GROUP BY user_id
