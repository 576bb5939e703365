-- Submissions, respondents and late uploads per survey, zone and interview day.
WITH s AS (
    SELECT DISTINCT 'Household' AS survey, hhid AS respondent_id, submission_uuid, zone, enumerator,
           interview_start, interview_end, submitted_at FROM households
    UNION ALL
    SELECT DISTINCT 'Enterprise', entid, submission_uuid, zone, enumerator,
           interview_start, interview_end, submitted_at FROM enterprises
)
SELECT survey, zone, CAST(interview_start AS DATE) AS interview_date,
       count(DISTINCT submission_uuid) AS submissions, count(DISTINCT respondent_id) AS respondents,
       count(DISTINCT submission_uuid) FILTER (
           WHERE epoch_us(submitted_at) - epoch_us(interview_end) > CAST(14 * 86400 AS BIGINT) * 1000000) AS late
FROM s GROUP BY survey, zone, CAST(interview_start AS DATE)
