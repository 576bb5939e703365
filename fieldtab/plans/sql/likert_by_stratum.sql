-- Households agreeing with each statement per zone and stratum, answer by answer.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), answers AS (
    SELECT k.zone, CASE WHEN f.urca_cat IN ('Town', '<1hr to large city', '<1hr to int. city', '<1hr to small city/town+')
                        THEN f.urca_cat END AS strata, items.item, items.code
    FROM kept k LEFT JOIN enum_areas f ON k.eaid = f.eaid,
         LATERAL (VALUES ('clean_air', q604_1), ('light', q604_2), ('temperature', q604_3), ('food_storage', q604_4),
                         ('communication', q604_5), ('digital_media', q604_6)) items(item, code)
)
SELECT a.zone, a.strata, a.item, count(*) AS n, count(*) FILTER (c.label IN ('Somewhat', 'A great deal')) AS agree,
       count(*) FILTER (c.label IN ('Somewhat', 'A great deal')) / count(*) AS prop
FROM answers a LEFT JOIN choice_lists c ON c.survey = 'household' AND c.list_name = 'likerttrustlist' AND c.name = a.code::VARCHAR
GROUP BY a.zone, a.strata, a.item
