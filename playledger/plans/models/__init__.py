"""Models trained on the warehouse. Only their few parameters are collected to the driver."""
