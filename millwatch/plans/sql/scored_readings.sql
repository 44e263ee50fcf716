-- uses: scored_in_both_orders
FROM scored_in_both_orders WHERE ordering = 'arrival'
