WITH newest AS $newest_messages
FROM $cleaned_sales ANTI JOIN newest USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at) FROM newest
