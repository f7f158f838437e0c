"""Column expressions shared by the builders."""
