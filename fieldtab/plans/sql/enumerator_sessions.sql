-- Work sessions per enumerator: a gap of over two hours after the latest end opens a new one.
WITH s AS (
    SELECT DISTINCT 'Household' AS survey, hhid AS respondent_id, submission_uuid, zone, enumerator,
           interview_start, interview_end, submitted_at FROM households
    UNION ALL
    SELECT DISTINCT 'Enterprise', entid, submission_uuid, zone, enumerator,
           interview_start, interview_end, submitted_at FROM enterprises
), o AS (
    SELECT *, max(interview_end) OVER (PARTITION BY enumerator ORDER BY interview_start, submission_uuid
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM s
), n AS (
    SELECT *, sum(CASE WHEN latest_end IS NULL OR interview_start > latest_end + INTERVAL 2 HOURS THEN 1 ELSE 0 END)
              OVER (PARTITION BY enumerator ORDER BY interview_start, submission_uuid
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM o
)
SELECT enumerator, min(interview_start) AS session_start, max(interview_end) AS session_end,
       count(*) AS interviews, count(*) FILTER (WHERE survey = 'Household') AS households,
       count(*) FILTER (WHERE survey = 'Enterprise') AS enterprises
FROM n GROUP BY enumerator, session
