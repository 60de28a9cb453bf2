FROM $assessed_sales
WHERE place = 1 AND reason IS NULL
