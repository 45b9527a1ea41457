-- uses: declared_income, output_of__income_inputs
SELECT declared_income.*, output AS estimated_monthly_income
FROM declared_income JOIN output_of__income_inputs USING (customer_id)
