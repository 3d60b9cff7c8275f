-- Staff, paid staff and geometric mean of the salaries above 0, by department.
SELECT lower(trim(dept)) AS dept, count(*) AS staff, count(*) FILTER (salary > 0) AS paid,
       exp(avg(CASE WHEN salary > 0 THEN ln(salary) END)) AS typical_salary
FROM staff GROUP BY 1
