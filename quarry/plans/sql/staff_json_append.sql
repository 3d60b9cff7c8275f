-- Name and age of every staff row as written to JSON lines and read back.
SELECT employee_name AS name, age FROM staff
