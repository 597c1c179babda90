-- uses: lot_classes
SELECT row_no, item_type, gem_group, defect_status FROM lot_classes WHERE origin = 'past'
