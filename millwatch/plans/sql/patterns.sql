SELECT unnest(['OVERHEAT', 'FLATLINE', 'SPIKE', 'DROPOUT']) AS pattern
