-- uses: lot_classes
SELECT row_no, material, gold_purity FROM lot_classes WHERE origin = 'past'
