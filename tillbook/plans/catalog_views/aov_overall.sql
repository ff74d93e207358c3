SELECT try_divide(money_sum(order_revenue), count(*)) AS aov FROM {database}.order_revenue
