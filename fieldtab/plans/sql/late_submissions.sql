-- Submissions uploaded more than fourteen days after their interview ended.
WITH subs AS (
    SELECT 'Household' AS survey, * EXCLUDE (hhid), hhid AS respondent_id FROM (SELECT DISTINCT ON (submission_uuid) * FROM households)
), esubs AS (
    SELECT 'Enterprise' AS survey, * EXCLUDE (entid), entid AS respondent_id FROM (SELECT DISTINCT ON (submission_uuid) * FROM enterprises)
), both_ AS (
    SELECT survey, respondent_id, submission_uuid, zone, eaid, enumerator, interview_start, interview_end, submitted_at FROM subs
    UNION ALL
    SELECT survey, respondent_id, submission_uuid, zone, eaid, enumerator, interview_start, interview_end, submitted_at FROM esubs
)
SELECT survey, submission_uuid, respondent_id AS id, zone, eaid, enumerator,
       (epoch_us(submitted_at) - epoch_us(interview_end)) / 1e6 / 86400 AS lag_days
FROM both_ WHERE (epoch_us(submitted_at) - epoch_us(interview_end)) / 1e6 / 86400 > 14
