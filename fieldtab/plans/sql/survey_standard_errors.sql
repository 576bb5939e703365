-- Weighted means per zone and the standard errors of a stratified sample of EAs, deviation by deviation.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), wide AS (
    SELECT f.zone, f.urca_cat AS stratum, k.eaid, k.natweight AS w,
           (CASE WHEN q104 = 1 THEN q106 WHEN q104 IS NOT NULL THEN q109 END)::DOUBLE AS agehead,
           q201::DOUBLE AS adults, q207_1::DOUBLE AS bicycle, q207_2::DOUBLE AS motorbike, q207_3::DOUBLE AS car,
           q212::DOUBLE AS bankcc, q215::DOUBLE AS mobmoney, q218::DOUBLE AS exp,
           (q301__1 = 1)::INT::DOUBLE AS hh_grid
    FROM kept k JOIN enum_areas f ON k.eaid = f.eaid
    WHERE isfinite(k.natweight) AND k.natweight > 0
), long AS (
    UNPIVOT wide ON agehead, adults, bicycle, motorbike, car, bankcc, mobmoney, exp, hh_grid INTO NAME variable VALUE y
), counted AS (
    SELECT *, sum(w * y) OVER g / sum(w) OVER g AS m FROM long WHERE isfinite(y) WINDOW g AS (PARTITION BY zone, variable)
), ea AS (
    SELECT zone, variable, stratum, eaid, sum(w * (y - m)) AS u FROM counted GROUP BY ALL
), deviations AS (
    SELECT *, u - avg(u) OVER s AS d, count(*) OVER s AS k FROM ea WINDOW s AS (PARTITION BY zone, variable, stratum)
), errors AS (
    SELECT zone, variable, sum(CASE WHEN k > 1 THEN k / (k - 1) * d * d END) AS v FROM deviations GROUP BY ALL
)
SELECT c.zone, c.variable, count(*) AS n, count(DISTINCT c.eaid) AS eas, any_value(c.m) AS mean,
       sqrt(any_value(e.v)) / sum(c.w) AS std_error
FROM counted c JOIN errors e ON c.zone = e.zone AND c.variable = e.variable
GROUP BY c.zone, c.variable
