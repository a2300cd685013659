-- One text slip per salary row.
SELECT id, 'salary_slip_' || CAST(id AS VARCHAR) AS file_stem,
       'Salary Slip - Example Traders' || chr(10) || 'Employee: ' || coalesce(employee_name, '') || chr(10)
       || 'Amount: Rs. ' || coalesce(CAST(amount AS VARCHAR), '') || chr(10)
       || 'Date: ' || coalesce(strftime(date, '%Y-%m-%d'), '') AS slip_text
FROM salary
