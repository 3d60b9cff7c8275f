-- Staff older than 21, as queried through the shared view.
SELECT employee_name, age FROM staff WHERE age > 21
