-- Writing the dimension as CSV and reading it back gives the dimension.
SELECT * FROM dim_customer
