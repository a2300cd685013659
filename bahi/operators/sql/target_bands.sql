-- Targets banded at 75 and 50 per cent.
SELECT id, name, percentage_achieved,
       CASE WHEN percentage_achieved >= 75 THEN 'success' WHEN percentage_achieved >= 50 THEN 'warning' ELSE 'danger' END AS band
FROM employee_targets
