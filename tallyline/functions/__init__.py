"""Column expressions shared by the loads: JSON text, money, fee tiers and time rounding."""
