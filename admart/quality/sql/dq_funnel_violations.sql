SELECT * FROM funnel_steps WHERE left_value > right_value
