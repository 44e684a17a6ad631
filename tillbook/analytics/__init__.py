"""Customer, cohort, revenue, product and payment metrics.

Unless a function documents otherwise, orders of all statuses are included, amounts are summed without currency
conversion, string comparisons are exact, and orphan rows are excluded.
"""
