ln(any_value(model.prior))
    - sum(ln(2 * pi() * model.variance) + pow(x - model.mean, 2) / model.variance) / 2
