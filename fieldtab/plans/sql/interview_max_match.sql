-- Highest share of numeric answers that a household has in common with another of its enumerator and EA.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), answers AS (
    UNPIVOT (SELECT hhid, COLUMNS(lambda c: c LIKE 'q%' AND c NOT IN ('q301', 'q301_other'))::DOUBLE FROM kept)
    ON COLUMNS(* EXCLUDE (hhid)) INTO NAME question VALUE answer
), given AS (
    SELECT hhid, count(*) AS n FROM answers GROUP BY hhid
), pairs AS (
    SELECT a.hhid, a.enumerator, a.eaid, b.hhid AS other
    FROM kept a JOIN kept b ON a.enumerator = b.enumerator AND a.eaid = b.eaid AND a.hhid <> b.hhid
), common AS (
    SELECT p.hhid, p.other, count(*) AS both_given, count(*) FILTER (x.answer = y.answer) AS equal
    FROM pairs p JOIN answers x ON x.hhid = p.hhid JOIN answers y ON y.hhid = p.other AND y.question = x.question
    GROUP BY ALL
)
SELECT p.hhid, p.enumerator, p.eaid, count(*) AS others,
       max(coalesce(c.equal / nullif(coalesce(g.n, 0) + coalesce(h.n, 0) - c.both_given, 0), 0)) AS match
FROM pairs p
LEFT JOIN common c ON c.hhid = p.hhid AND c.other = p.other
LEFT JOIN given g ON g.hhid = p.hhid
LEFT JOIN given h ON h.hhid = p.other
GROUP BY ALL
