-- Name and favorite color of every staff row, nulls kept.
SELECT employee_name AS name, favorite_color FROM staff
