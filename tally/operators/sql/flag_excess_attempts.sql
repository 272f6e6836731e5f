-- Attempts with more than five attempts from the same address in the trailing minute.
SELECT attempt_id, client_ip, attempted_at, attempts_in_window FROM (
  SELECT attempt_id, client_ip, attempted_at,
         COUNT(*) OVER (PARTITION BY client_ip ORDER BY epoch_us(attempted_at)
                        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS attempts_in_window
  FROM login_attempts
) WHERE attempts_in_window > 5
