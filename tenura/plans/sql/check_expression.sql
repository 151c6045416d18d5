SELECT * FROM activity WHERE to_date < from_date
