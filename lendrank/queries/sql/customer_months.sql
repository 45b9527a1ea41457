-- Every customer once for each month end, here called a scope.
-- uses: month_ends
SELECT *, unnest((SELECT list(scope) FROM month_ends)) AS scope FROM customer_master
