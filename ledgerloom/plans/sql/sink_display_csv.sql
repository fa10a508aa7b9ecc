SELECT * REPLACE (
    translate(format('{:,.2f}', budget_amount), ',.', ' ,') AS budget_amount,
    translate(format('{:,.2f}', actual_amount), ',.', ' ,') AS actual_amount,
    translate(format('{:,.2f}', cost), ',.', ' ,') AS cost,
    translate(format('{:,.2f}', revenue), ',.', ' ,') AS revenue,
    translate(format('{:,.2f}', claim_amount), ',.', ' ,') AS claim_amount
)
FROM (${clean_transactions})
