SELECT review_id, transaction_id, account_number, amount, posted_at, reviewed_at
FROM journal_entries JOIN transaction_reviews USING (transaction_id)
WHERE is_rejected AND reviewed_at BETWEEN posted_at AND posted_at + INTERVAL 336 HOURS
