WITH labelled AS (
    SELECT passenger_id, nullif(ticket, '') AS ticket, nullif(cabin, '') AS cabin,
           CASE WHEN survived IN (0, 1) THEN survived END AS label
    FROM passengers
), others AS (
    SELECT passenger_id,
           avg(label) OVER everyone AS prior,
           CASE WHEN ticket IS NULL THEN 0 ELSE count(label) OVER same_ticket END AS n_ticket,
           CASE WHEN ticket IS NOT NULL THEN sum(label) OVER same_ticket END AS ticket_survivors,
           CASE WHEN cabin IS NULL THEN 0 ELSE count(label) OVER same_cabin END AS n_cabin,
           CASE WHEN cabin IS NOT NULL THEN sum(label) OVER same_cabin END AS cabin_survivors
    FROM labelled
    WINDOW everyone AS (
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
           same_ticket AS (PARTITION BY ticket
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
           same_cabin AS (PARTITION BY cabin
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT passenger_id,
       n_ticket, (coalesce(ticket_survivors, 0) + prior) / (n_ticket + 1) AS ticket_rate,
       n_cabin, (coalesce(cabin_survivors, 0) + prior) / (n_cabin + 1) AS cabin_rate
FROM others
