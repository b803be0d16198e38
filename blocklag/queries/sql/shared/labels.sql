labels (kind, label) AS (
    VALUES
        ('pubkeyhash', 'Standard'),
        ('nulldata', 'Null Data'),
        ('scripthash', 'Script Hash'),
        ('pubkey', 'Public Key'),
        ('multisig', 'Multisignature'),
        ('nonstandard', 'Nonstandard')
)
