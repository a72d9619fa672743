-- Won deals whose installments add up to more than the deal is worth.
SELECT * FROM ${overpaid_by: stored_dues}
