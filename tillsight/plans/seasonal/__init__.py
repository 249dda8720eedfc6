"""Holiday-season sales jobs over the seasonal sales extract."""
