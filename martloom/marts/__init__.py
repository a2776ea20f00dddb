"""Monthly customer marts: the plain mart, the currency mart and the loyalty mart."""
