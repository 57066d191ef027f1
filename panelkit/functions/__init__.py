"""Column -> Column expression builders. Nothing here touches a DataFrame."""
