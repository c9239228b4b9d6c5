-- The day that is screened.
SELECT least(DATE '2024-08-30', max(date)) FROM stored_quotes
