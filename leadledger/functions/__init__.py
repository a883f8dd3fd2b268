"""Column expressions for normalization, match rules, keys and UTC time arithmetic."""
