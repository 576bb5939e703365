-- Interviews far from their enumerator's median duration in the same survey.
WITH subs AS (
    SELECT 'Household' AS survey, * EXCLUDE (hhid), hhid AS respondent_id FROM (SELECT DISTINCT ON (submission_uuid) * FROM households)
), esubs AS (
    SELECT 'Enterprise' AS survey, * EXCLUDE (entid), entid AS respondent_id FROM (SELECT DISTINCT ON (submission_uuid) * FROM enterprises)
), both_ AS (
    SELECT survey, respondent_id, submission_uuid, zone, eaid, enumerator, interview_start, interview_end, submitted_at FROM subs
    UNION ALL
    SELECT survey, respondent_id, submission_uuid, zone, eaid, enumerator, interview_start, interview_end, submitted_at FROM esubs
), m AS (
    SELECT lower(survey) AS survey, respondent_id, submission_uuid, enumerator,
           (epoch_us(interview_end) - epoch_us(interview_start)) / 1e6 / 60 AS minutes
    FROM both_
), md AS (
    SELECT *, median(minutes) OVER (PARTITION BY enumerator, survey) AS median FROM m
)
SELECT submission_uuid, survey, respondent_id, enumerator, minutes, median FROM md
WHERE minutes < median / 3 OR minutes > median * 3 OR minutes <= 0
