-- Mean of the non-null salaries; NaN when there are none.
SELECT CASE WHEN count(salary) = 0 THEN CAST('NaN' AS DOUBLE)
            ELSE CAST(sum(salary) AS DOUBLE) / count(salary) END AS average_salary
FROM staff
