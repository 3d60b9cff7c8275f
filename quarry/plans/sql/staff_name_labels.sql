-- 'Name: ' and the stored name ('null' when absent).
SELECT username, 'Name: ' || coalesce(employee_name, 'null') AS label FROM staff
