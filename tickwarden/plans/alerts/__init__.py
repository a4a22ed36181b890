"""Alert rules and the alert lifecycle, from detection to delivery."""
