-- Staff bound to (name, salary).
SELECT employee_name AS name, salary FROM staff
