['nonstandard', 'nulldata', 'multisig', 'scripthash', 'pubkey', 'pubkeyhash'][
    list_position([nonstandard > 0, nulldata > 0, multisig > 0, scripthash > 0, pubkey > 0, true], true)
]
