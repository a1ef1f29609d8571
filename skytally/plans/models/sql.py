"""Reference SQL queries for the exact models (DuckDB dialect)."""

from itertools import combinations

from skytally.plans.models.linear import MEASURES

DELAY_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{x}' AS first_measure, '{y}' AS second_measure, count(*) AS observations,
           CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END
               AS correlation
    FROM airtraffic
    WHERE {x} IS NOT NULL AND {y} IS NOT NULL
    """ for x, y in combinations(MEASURES, 2))

# Apply Cramer's rule to the covariances of the predictors a, b and c and the arrival delay y.
ARRIVAL_DELAY_FIT = """
    WITH moments AS (
             SELECT count(*) AS observations, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc,
                    avg(y) AS my, var_pop(a) AS aa, var_pop(b) AS bb, var_pop(c) AS cc,
                    var_pop(y) AS yy, covar_pop(a, b) AS ab, covar_pop(a, c) AS ac,
                    covar_pop(b, c) AS bc, covar_pop(a, y) AS ya, covar_pop(b, y) AS yb,
                    covar_pop(c, y) AS yc
             FROM (SELECT DepDelay AS a, TaxiOut AS b, Distance AS c, ArrDelay AS y FROM airtraffic)
             WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND y IS NOT NULL),
         cofactors AS (
             SELECT *, bb * cc - bc * bc AS kaa, ac * bc - ab * cc AS kab, ab * bc - ac * bb AS kac,
                    aa * cc - ac * ac AS kbb, ab * ac - aa * bc AS kbc, aa * bb - ab * ab AS kcc,
                    aa * kaa + ab * kab + ac * kac AS determinant,
                    CASE WHEN determinant > 1e-12 * aa * bb * cc THEN determinant END AS divisor
             FROM moments),
         slopes AS (
             SELECT *, (kaa * ya + kab * yb + kac * yc) / divisor AS per_dep_minute,
                    (kab * ya + kbb * yb + kbc * yc) / divisor AS per_taxi_minute,
                    (kac * ya + kbc * yb + kcc * yc) / divisor AS per_mile
             FROM cofactors)
    SELECT observations,
           my - per_dep_minute * ma - per_taxi_minute * mb - per_mile * mc AS intercept,
           per_dep_minute, per_taxi_minute, per_mile,
           sqrt(abs(yy - per_dep_minute * ya - per_taxi_minute * yb - per_mile * yc)) AS rmse
    FROM slopes
"""
