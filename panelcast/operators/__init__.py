"""DataFrame -> DataFrame operators over observations, monthly panels and features."""
